WITH bridge AS (SELECT DISTINCT address AS contract_id FROM rules WHERE app = 'bridge'),
signers AS (
    SELECT unnest(required_auths) AS account
    FROM transaction_pool JOIN bridge USING (contract_id) WHERE status = 'CONFIRMED'
    UNION SELECT 'acct:reserve.desk'
), digits AS (
    SELECT account, [instr('123456789abcdef', d)::HUGEINT FOR d IN string_split(lower(value_hex), '')] AS digits
    FROM state_entries JOIN bridge USING (contract_id) JOIN signers ON state_key = 'a-' || account
    WHERE account ^@ 'acct:' AND regexp_full_match(value_hex, '0*[0-9a-fA-F]{1,30}')
)
SELECT account, try_cast(list_reduce(digits, lambda sum, d: sum * 16 + d) AS DECIMAL(38, 6)) AS balance
FROM digits WHERE balance > 0
