-- Each product's description as lower-case whitespace tokens.
WITH texts AS (
    SELECT product_id_indexed, min(about_product) AS about_product
    FROM catalog_docs
    WHERE about_product IS NOT NULL AND product_id_indexed IS NOT NULL
    GROUP BY product_id_indexed
),
lowered AS (
    SELECT product_id_indexed, lower(about_product) AS t,
           regexp_split_to_array(lower(about_product), '[ \t\n\x0B\f\r]') AS parts
    FROM texts
),
tokens AS (
    SELECT product_id_indexed,
           CASE
               WHEN NOT regexp_matches(t, '[ \t\n\x0B\f\r]') THEN [t]
               WHEN list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) IS NULL
                   THEN CAST([] AS VARCHAR[])
               ELSE parts[1 : len(parts)
                          - list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) + 1]
           END AS tokens
    FROM lowered
),
terms AS (
    SELECT product_id_indexed, unnest(tokens) AS term FROM tokens
),
vocab AS (
    SELECT DISTINCT term, hex(encode(term)) AS hx, octet_length(encode(term)) AS n FROM terms
),
folded AS (
    SELECT term, hx, n,
           list_reduce(
               [CAST(42 AS BIGINT)] || list_transform(
                   generate_series(0, n // 4 - 1),
                   lambda i: CAST((CAST((((CAST((CAST(CAST('0x' || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 6, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 4, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 2, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT), 2) AS UBIGINT) AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT)) << 15) & 4294967295 | ((CAST((CAST(CAST('0x' || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 6, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 4, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT) + 2, 2) || substr(hx, CAST(i * 8 + 1 AS BIGINT), 2) AS UBIGINT) AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT)) >> 17)) AS HUGEINT) * 461845907) % 4294967296 AS BIGINT)),
               lambda h, k: CAST((CAST((CAST((((xor(h, k)) << 13) & 4294967295 | ((xor(h, k)) >> 19)) AS HUGEINT) * 5) % 4294967296 AS BIGINT) + 3864292196) % 4294967296 AS BIGINT)
           ) AS h0
    FROM vocab
),
tailed AS (
    SELECT term, xor(xor(h0,
               CASE WHEN n % 4 = 0 THEN CAST(0 AS BIGINT)
                    ELSE CAST((CAST((((CAST((CAST(CAST('0x' || coalesce(nullif(substr(hx, (n // 4) * 8 + 5, 2), ''), '00') || coalesce(nullif(substr(hx, (n // 4) * 8 + 3, 2), ''), '00') || substr(hx, (n // 4) * 8 + 1, 2) AS UBIGINT) AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT)) << 15) & 4294967295 | ((CAST((CAST(CAST('0x' || coalesce(nullif(substr(hx, (n // 4) * 8 + 5, 2), ''), '00') || coalesce(nullif(substr(hx, (n // 4) * 8 + 3, 2), ''), '00') || substr(hx, (n // 4) * 8 + 1, 2) AS UBIGINT) AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT)) >> 17)) AS HUGEINT) * 461845907) % 4294967296 AS BIGINT) END),
               CAST(n AS BIGINT)) AS h1
    FROM folded
),
mixed1 AS (SELECT term, CAST((CAST(xor(h1, h1 >> 16) AS HUGEINT) * 2246822507) % 4294967296 AS BIGINT) AS h2 FROM tailed),
mixed2 AS (SELECT term, CAST((CAST(xor(h2, h2 >> 13) AS HUGEINT) * 3266489909) % 4294967296 AS BIGINT) AS h3 FROM mixed1),
hashed AS (
    SELECT term, CASE WHEN xor(h3, h3 >> 16) >= 2147483648 THEN xor(h3, h3 >> 16) - 4294967296
                      ELSE xor(h3, h3 >> 16) END AS signed_hash
    FROM mixed2
),
buckets AS (
    SELECT term, CAST(((signed_hash % 20) + 20) % 20 AS INTEGER) AS bucket FROM hashed
),
counts AS (
    SELECT t.product_id_indexed, b.bucket, count(*) AS tf
    FROM terms t JOIN buckets b USING (term)
    GROUP BY ALL
),
n_docs AS (SELECT count(*) AS n FROM texts),
dfs AS (SELECT bucket, count(*) AS df FROM counts GROUP BY bucket),
idf AS (
    SELECT CAST(g.range AS INTEGER) AS bucket, coalesce(d.df, 0) AS df,
           ln((n + 1.0) / (coalesce(d.df, 0) + 1.0)) AS weight
    FROM range(0, 20) g LEFT JOIN dfs d ON d.bucket = g.range CROSS JOIN n_docs
),
weighted AS (
    SELECT c.product_id_indexed, c.bucket, c.tf * i.weight AS w
    FROM counts c JOIN idf i USING (bucket)
),
norms AS (SELECT product_id_indexed, sqrt(sum(w * w)) AS norm FROM weighted GROUP BY ALL),
unit AS (
    SELECT w.product_id_indexed, w.bucket,
           CASE WHEN n.norm > 0 THEN w.w / n.norm ELSE 0.0 END AS value
    FROM weighted w JOIN norms n USING (product_id_indexed)
)
SELECT product_id_indexed, tokens FROM tokens
