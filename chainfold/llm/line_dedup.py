"""Deduplicate repeated runs of lines across a corpus using content-defined chunking.

Chunk boundaries are the local minima of a rolling hash over line hashes (Bjørner, Blass and
Gurevich, 2010). They depend only on nearby lines, so a passage is split the same way wherever it
occurs. Chunks are then counted across the corpus. The first and last chunks of a passage depend on
the surrounding text, so each match is extended over adjacent matching lines and then verified byte
by byte. Everything runs in Spark SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainfold.functions.sql import quoted
from chainfold.llm.rows import pack_documents, unpack_documents
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import NUM_SALTS, lookup

_LINES = r"split(text, '\n')"
_NOT_BLANK = r"RLIKE r'\S'"
_WINDOW_HASH = "rolling[i]"
_CHUNK_HASH = "xxhash64(slice(pairs, span.start + 1, span.stop - span.start - 1))"

# Adjacent windows cannot both be local minima, and a text's first and last windows never are.
_IS_MINIMUM = "get(rolling, {0}) < get(rolling, {0} - 1) AND get(rolling, {0}) <= get(rolling, {0} + 1)"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, max_lines: int = 8, exhaustive: bool = False
) -> DataFrame:
    """Remove duplicate chunks of lines from documents, keeping the first occurrence of each.

    The rolling hash covers ``window`` non-blank lines; blank lines are attached to the surrounding
    lines. Chunks average about three lines and range from two to ``max_lines``, so a single line is
    never removed on its own. A chunk and its adjacent matching lines are removed only if they are
    byte-identical to the first occurrence. Occurrences are ordered by ``doc_id`` (nulls last), then
    by line number, and duplicates within a document are also removed. Lines are delimited by
    ``\\n``, and blank lines at either end of a duplicate are preserved.

    An exact copy of a multi-line text is always removed. An embedded passage is removed if it
    contains a whole chunk: recall is low for two lines, about 50% for five and 90% for eight.
    ``exhaustive`` gives full recall at the cost of shuffling one row per line instead of per chunk.
    It also splits wherever a duplicate starts or ends, so every line in a previously seen window
    is removed.

    Every row is returned with its cleaned ``text``, ``n_removed_lines`` and ``removed_chunks``
    (zero-based ``first_line`` in the original text, and ``n_lines``), which may overlap. A text with
    all lines removed becomes empty. Null and empty texts are unchanged, and empty input returns no
    rows. Rows with the same id and text are treated as one document: they get the same result and
    are not duplicates of each other. Run time is linear in text length.
    """
    return unpack_documents(
        _deduplicate_chunks(pack_documents(docs), window, max_lines, exhaustive),
        docs.columns,
        n_removed_lines="n_removed",
        removed_chunks="coalesce(spans, array())",
    )


def drop_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    max_lines: int = 8,
    length_column: str | None = None,
    exhaustive: bool = False,
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but add no columns and drop documents that become blank.

    If ``length_column`` is present, it is updated to the character count of each shortened text.
    """
    rows = _deduplicate_chunks(pack_documents(docs), window, max_lines, exhaustive)
    rows = rows.filter(f"spans IS NULL OR text {_NOT_BLANK}")
    if length_column in docs.columns:
        field_name = quoted(length_column)
        data_type = docs.schema[length_column].dataType.simpleString()
        length = expr(
            f"if(spans IS NULL, rest.{field_name}, CAST(length(text) AS {data_type}))"
        )
        rows = rows.withColumn("rest", rows["rest"].withField(field_name, length))
    return unpack_documents(rows, docs.columns)


def _deduplicate_chunks(
    rows: DataFrame, window: int, max_lines: int, exhaustive: bool
) -> DataFrame:
    """Return keyed rows with deduplicated text and the removed ``spans`` (null if none).

    Candidates are found by hash, so only likely duplicates are compared byte by byte.
    """
    if not 2 <= window <= 64 or max_lines < 3:
        raise ValueError(
            "the window needs 2 to 64 lines and max_lines must be at least 3"
        )
    find_duplicates = _find_duplicate_passages if exhaustive else _find_duplicate_chunks
    duplicate_spans = find_duplicates(rows, window, max_lines).selectExpr(
        "place.key AS key", "struct(place.span.first_line, place.span.n_lines) AS span"
    )
    return _remove_spans(_with_spans(rows, duplicate_spans, "left"))


def _find_duplicate_chunks(rows: DataFrame, window: int, max_lines: int) -> DataFrame:
    """Return the ``place`` of each extended chunk that is byte-identical to an earlier one."""
    matches = _find_repeated_spans(
        _chunk_by_rolling_hash(rows, window, max_lines), "signature"
    )
    candidates = _split_lines(
        _with_spans(rows, _extend_matches(matches.filter("place <> first")), "inner")
    )
    first_line = "filled[span.start]"
    n_lines = "filled[span.stop - 1] - filled[span.start] + 1"
    chunk_struct = rf"""named_struct(
        'span', struct(span.start, {first_line} AS first_line, {n_lines} AS n_lines, span.later),
        'content', array_join(slice(lines, {first_line} + 1, {n_lines}), '\n'))"""
    chunks = candidates.selectExpr(
        "key", f"inline(transform(spans, span -> {chunk_struct}))"
    )
    return _find_repeated_spans(chunks, "content").filter(
        "place.span.later AND (place.key <> first.key OR place.span.start > first.span.start)"
    )


def _chunk_by_rolling_hash(rows: DataFrame, window: int, max_lines: int) -> DataFrame:
    """Split at rolling hash minima and return each chunk's ``key``, ``span`` and ``signature``.

    A span holds ``start`` and ``stop`` indices into the non-blank lines, plus short hashes of the
    context lines ``before`` and ``after`` it, nearest first. The context covers the furthest a
    passage can extend without containing another chunk.
    """
    step = max_lines - 1
    context_size = max_lines + window
    pair_hash = "(line, i) -> xxhash64(spaced[i], lines[line])"
    is_minimum = _IS_MINIMUM.format(f"i - {window // 2}")
    boundaries = f"filter(sequence(0, size(filled)), i -> i IN (0, size(filled)) OR {is_minimum})"
    rows = _with_rolling_hashes(rows.filter(r"contains(text, '\n')"), window).filter(
        "size(filled) > 1"
    )
    rows = _with_non_inlined_column(
        rows, "pairs", f"transform(slice(filled, 2, size(filled)), {pair_hash})"
    )
    rows = _with_non_inlined_column(
        rows, "marks", "transform(pairs, pair -> hash(pair))"
    )
    rows = _with_non_inlined_column(rows, "cuts", boundaries)
    # A constant hash has no local minimum, so split long segments at fixed intervals.
    spans = f"""flatten(transform(slice(cuts, 2, size(cuts)), (stop, i) ->
        transform(sequence(cuts[i], stop - 2, {step}), start -> named_struct(
            'start', start, 'stop', if(stop - start > {max_lines}, start + {step}, stop)))))"""
    n_before = f"least(span.start, {context_size})"
    chunk_struct = f"""named_struct(
        'span', named_struct(
            'start', span.start,
            'stop', span.stop,
            'before', reverse(slice(marks, span.start - {n_before} + 1, {n_before})),
            'after', slice(marks, span.stop, {context_size})),
        'signature', struct(span.stop - span.start AS size, {_CHUNK_HASH} AS digest))"""
    return rows.selectExpr("key", f"inline(transform({spans}, span -> {chunk_struct}))")


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend matches over adjacent equal lines and return the ``key`` and ``span`` of both sides.

    Extension stops at the next match in the same text, so duplicated text is compared about once.
    It includes that match's first line in order to cover any blank lines in between.
    """
    n_before, n_after = (f"""int(array_position(array_append(
            zip_with(place.span.{side}, first.span.{side}, (a, b) -> a <=> b),
            false), false)) - 1""" for side in ("before", "after"))
    gap_to_first = "if(place.key = first.key, place.span.start - first.span.stop, NULL)"
    match_struct = f"""struct(place.span.start, place.span.stop, least({n_before}, {gap_to_first}) AS lead,
        {n_after} AS trail, first.key AS source, first.span.start - place.span.start AS shift)"""
    matches = matches.selectExpr("place.key AS key", f"{match_struct} AS match")
    matches_by_doc = aggregate(
        matches, ["key"], "sort_array(collect_set(match)) AS matches"
    )
    extended = """transform(matches, (match, i) -> struct(match.source, match.shift,
        greatest(match.start - match.lead, get(matches, i - 1).stop) AS start,
        least(match.stop + match.trail, get(matches, i + 1).start + 1) AS stop))"""
    both_sides = """stack(2,
        key, struct(start, stop, true AS later),
        source, struct(start + shift AS start, stop + shift AS stop, false AS later))"""
    return matches_by_doc.selectExpr("key", f"inline({extended})").selectExpr(
        f"{both_sides} AS (key, span)"
    )


def _find_duplicate_passages(rows: DataFrame, window: int, max_lines: int) -> DataFrame:
    """Return the ``place`` of each passage chunk that also occurs at least one window earlier.

    A passage is a run of repeated windows that always occur together, in the same order.
    """
    candidates = _with_spans(rows, _find_repeated_windows(rows, window), "inner")
    return _find_repeated_spans(
        _extract_chunks(candidates, window, max_lines), "content"
    ).filter(
        f"place.key <> first.key OR place.span.start >= first.span.start + {window}"
    )


def _split_lines(rows: DataFrame) -> DataFrame:
    """Add each text's ``lines`` and the indices of its non-blank lines (``filled``)."""
    non_blank_indices = (
        f"filter(sequence(0, size(lines) - 1), i -> lines[i] {_NOT_BLANK})"
    )
    return _with_non_inlined_column(
        _with_non_inlined_column(rows, "lines", _LINES), "filled", non_blank_indices
    )


def _with_rolling_hashes(rows: DataFrame, window: int) -> DataFrame:
    """Add ``lines``, ``filled`` and the ``rolling`` hash of each window of non-blank lines."""
    # Cyclic polynomial hash: each line's hash is rotated by its distance from the window's end.
    # Every line hash except the last also covers the blank lines that follow it.
    rotated_hashes = (
        f"(shiftleft(spaced[i + {offset}], {shift})"
        f" | shiftrightunsigned(spaced[i + {offset}], {64 - shift}))"
        for offset, shift in enumerate(range(window - 1, 0, -1))
    )
    rolling_hash = " ^ ".join(
        [*rotated_hashes, f"xxhash64(lines[filled[i + {window - 1}]])"]
    )
    trailing_blanks = (
        "slice(lines, line + 2, coalesce(get(filled, i + 1) - line - 1, 0))"
    )
    rows = _split_lines(rows)
    rows = _with_non_inlined_column(
        rows,
        "spaced",
        f"transform(filled, (line, i) -> xxhash64(lines[line], {trailing_blanks}))",
    )
    window_starts = f"slice(filled, 1, greatest(size(filled) - {window - 1}, 0))"
    return _with_non_inlined_column(
        rows, "rolling", f"transform({window_starts}, (own, i) -> {rolling_hash})"
    )


def _find_repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """Return the ``key`` and ``span`` of every window whose hash occurs more than once.

    A span holds its ``start`` index into the non-blank lines and two checksums: ``places`` covers
    all occurrences of its hash, and ``successors`` covers those positions shifted by one line. If a
    window's ``successors`` equals the next window's ``places``, the two always occur together.
    """
    window_struct = f"named_struct('span', i, 'window_hash', {_WINDOW_HASH})"
    windows = _with_rolling_hashes(
        rows.filter(r"contains(text, '\n')"), window
    ).selectExpr("key", f"inline(transform(rolling, (own, i) -> {window_struct}))")
    checksums = (
        f"sum(shiftright(xxhash64(place.key, place.span + {offset}), 32)) AS {name}"
        for offset, name in enumerate(("places", "successors"))
    )
    return _find_repeated_spans(windows, "window_hash", *checksums).selectExpr(
        "place.key AS key", "struct(place.span AS start, places, successors) AS span"
    )


def _extract_chunks(rows: DataFrame, window: int, max_lines: int) -> DataFrame:
    """Chunk the repeated windows in ``spans``, returning ``key``, ``span`` and ``content``."""
    # Passage and boundary indices refer to non-blank lines only.
    is_passage_break = (
        "({0}.start + 1 = {1}.start AND {0}.successors = {1}.places) IS NOT TRUE"
    )
    passages = f"""zip_with(
        filter(spans, (span, i) -> {is_passage_break.format("get(spans, i - 1)", "span")}),
        filter(spans, (span, i) -> {is_passage_break.format("span", "get(spans, i + 1)")}),
        (opening, closing) -> array(opening.start, closing.start + {window}))"""
    # Only consider hashes inside the passage. Adjacent windows cannot both be local minima, and a
    # minimum is skipped if it would leave a single trailing line.
    start, stop = "passage[0]", "passage[1]"
    prev_hash, current_hash, next_hash = (
        f"get(rolling, i - {window + step})" for step in (1, 0, -1)
    )
    boundaries = f"""transform({passages}, passage -> filter(sequence({start}, {stop}), i ->
        i IN ({start}, {stop})
        OR i BETWEEN {start} + {window + 1} AND {stop} - 2
            AND {current_hash} < {prev_hash} AND {current_hash} <= {next_hash}))"""
    # A constant hash has no local minimum, so split long segments at fixed intervals.
    step = max_lines - 1
    end = f"if(stop - start > {max_lines}, start + {step}, stop)"
    end_line = f"if({end} = element_at(cuts, -1), filled[{end} - 1] + 1, filled[{end}])"
    spans = f"""flatten(transform({boundaries}, cuts ->
        flatten(transform(slice(cuts, 2, size(cuts)), (stop, i) ->
            transform(sequence(cuts[i], stop - 2, {step}), start -> named_struct(
                'start', start,
                'first_line', filled[start],
                'n_lines', {end_line} - filled[start]))))))"""
    content = r"array_join(slice(lines, span.first_line + 1, span.n_lines), '\n')"
    chunk_struct = f"named_struct('span', span, 'content', {content})"
    return _with_rolling_hashes(rows, window).selectExpr(
        "key", f"inline(transform({spans}, span -> {chunk_struct}))"
    )


def _with_non_inlined_column(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer may inline a plain alias into the lambda that references it, re-evaluating it for
    every element. Wrapping the expression in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode_outer(array({value})) AS {name}")


def _find_repeated_spans(spans: DataFrame, by: str, *measures: str) -> DataFrame:
    """Return spans whose ``by`` value has more than one ``place``, with its ``first`` occurrence.

    Spans are salted to spread hot keys across tasks. They are repartitioned before aggregation so
    that the aggregate and the join reuse one shuffle and each text is chunked only once.
    ``measures`` are additional aggregate expressions over the occurrences of each value.
    """
    occurrences = spans.selectExpr(
        by, "struct(key, span) AS place", f"hash(key, span) & {NUM_SALTS - 1} AS salt"
    ).repartition(by, "salt")
    agg_exprs = (
        "min(place) AS first",
        "max(place) AS last",
        "collect_set(salt) AS salts",
    )
    duplicates = aggregate(occurrences, [by], *agg_exprs, *measures).filter(
        "first <> last"
    )
    salted_duplicates = duplicates.selectExpr(
        "* EXCEPT (last, salts)", "explode(salts) AS salt"
    )
    return occurrences.join(salted_duplicates, [by, "salt"])


def _with_spans(rows: DataFrame, occurrences: DataFrame, how: str) -> DataFrame:
    """Join each document to its sorted, distinct ``spans`` from ``occurrences``.

    Documents are packed into one column before the shuffle. This prevents column pruning from
    giving each consumer a different exchange, so Spark reuses one shuffle for all such joins.
    """
    spans = aggregate(occurrences, ["key"], "sort_array(collect_set(span)) AS spans")
    packed = rows.selectExpr("key", "array(struct(text, rest)) AS packed")
    return lookup(packed, spans, ["key"], how).selectExpr(
        "key", "spans", "inline_outer(packed)"
    )


def _remove_spans(rows: DataFrame) -> DataFrame:
    """Remove the lines covered by ``spans``, which may overlap, and count them in ``n_removed``."""
    retained_segments = """zip_with(
        array_prepend(sort_array(transform(spans, span -> span.first_line + span.n_lines)), 0),
        array_append(spans.first_line, size(lines)),
        (start, stop) -> slice(lines, start + 1, greatest(stop - start, 0)))"""
    rows = _with_non_inlined_column(rows, "lines", f"if(spans IS NULL, NULL, {_LINES})")
    return _with_non_inlined_column(
        rows, "kept", f"flatten({retained_segments})"
    ).selectExpr(
        "key",
        "rest",
        "spans",
        r"if(spans IS NULL, text, array_join(kept, '\n')) AS text",
        "if(spans IS NULL, 0, size(lines) - size(kept)) AS n_removed",
    )
