"""Test the pipeline end to end on a synthetic corpus with one targeted case per stage."""

import re
import textwrap

import pytest

import corpus_pipeline
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.llm.test_bpe import library_ids

BENCHMARK_TEXT = generate_text(99, 30)
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, folder):
    passage = textwrap.fill(generate_text(50, 400), 60)
    texts = {
        doc_id: textwrap.fill(generate_text(doc_id, 200), 60) for doc_id in range(10)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{passage}" for doc_id in (1, 2)}
    texts |= {
        10: generate_text(10, 3000),
        11: f"{generate_text(10, 3000)} end",
        12: texts[3],
        13: "12 34 !",
    }
    texts |= {14: f"{generate_text(14, 100)} {BENCHMARK_TEXT}", 15: None}
    rows = [
        (doc_id, text, "la", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    docs_df.write.parquet(f"{folder}/documents.parquet")

    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens", "lossless"]
    actual = collect_sorted(
        result_df, "doc_id", "text", "n_chars", "token_ids", "lossless"
    )
    assert [row[0] for row in actual] == [*range(11)]
    for doc_id, text, num_chars, token_ids, lossless in actual:
        assert (
            len(text) < len(texts[2]) - 1500 if doc_id == 2 else text == texts[doc_id]
        )
        assert (num_chars, token_ids, lossless) == (len(text), library_ids(text), True)


@pytest.mark.parametrize(("number", "kept"), [*enumerate([6, 11, 7, 11, 11])])
def test_stage_handles_edge_case_and_empty_input(spark, folder, odd_docs, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = odd_docs.selectExpr(
        "*", "if(doc_id = 5, 'la', NULL) AS lang", "int(NULL) AS n_chars"
    )
    result_df = stage(spark, docs_df, folder)
    result_table = result_df.toArrow()
    assert result_table.num_rows == kept
    for column in {*CONFLICTING_COLUMNS} - {"token_ids", "n_tokens"}:
        assert set(result_table[column].to_pylist()) == {"mine"}
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, docs_df.limit(0), folder).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_stage_shuffles_document_text_once(spark, sample, settings, capsys, stage):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    stage(spark, spark.read.parquet(f"{sample}/documents.parquet"), sample).explain(
        "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(text|packed)#", exchange)) for exchange in exchanges)
        == 1
    )
