-- Every cell as its raw text, its trimmed text and its number. All three are null if the cell is missing.
WITH present AS (
    SELECT CASE
        WHEN COLUMNS(*) NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
            '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(*)
    END AS "\0"
    FROM charging_sessions
),
trimmed AS (
    SELECT {
        'raw': COLUMNS(*),
        'text': regexp_replace(COLUMNS(*), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    } AS "\0"
    FROM present
)
SELECT struct_insert(COLUMNS(*), number := CASE
    WHEN regexp_full_match(COLUMNS(*)['text'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(COLUMNS(*)['text'] AS DOUBLE))
    THEN TRY_CAST(COLUMNS(*)['text'] AS DOUBLE)
END) AS "\0"
FROM trimmed
