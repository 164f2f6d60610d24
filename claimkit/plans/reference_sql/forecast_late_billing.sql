WITH claims AS (
    SELECT s, CAST(substr(s, 1, 4) AS INTEGER) * 12 + CAST(substr(s, 5) AS INTEGER) AS served,
           CAST(substr(p, 1, 4) AS INTEGER) * 12 + CAST(substr(p, 5) AS INTEGER) AS billed, value
    FROM (
        SELECT trim(PA_CMP) AS s, trim(PA_MVM) AS p,
               CASE WHEN regexp_full_match(trim(PA_VALAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PA_VALAPR) AS DECIMAL(18,2)) END AS value
        FROM outpatient_production
    )
    WHERE regexp_full_match(s, '[0-9]{4}(0[1-9]|1[0-2])') AND regexp_full_match(p, '[0-9]{4}(0[1-9]|1[0-2])')
      AND '202101' <= s AND s <= p AND p <= '202212'
)
, months AS (
    SELECT s, 2022 * 12 + 12 - served AS age, CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS billed_value
    FROM claims GROUP BY 1, 2
)
, totals AS (
    SELECT m.s, m.age, d.d,
           (SELECT coalesce(sum(value), 0) FROM claims c WHERE c.s = m.s AND billed - served <= d.d) AS value
    FROM months m, range(24) d(d)
)
, growth AS (
    SELECT b.d, CASE WHEN sum(a.value) = 0 THEN 1.0 ELSE CAST(sum(b.value) AS DOUBLE) / CAST(sum(a.value) AS DOUBLE) END AS g
    FROM totals a JOIN totals b ON a.s = b.s AND b.d = a.d + 1 AND b.d <= b.age
    GROUP BY 1
)
, expected AS (
    SELECT s, billed_value,
           CAST(billed_value AS DOUBLE) * list_reduce(
               list_prepend(CAST(1 AS DOUBLE), coalesce((SELECT list(CAST(g AS DOUBLE) ORDER BY d) FROM growth WHERE d > age), [])),
               lambda x, y: x * y) AS expected_value
    FROM months
)
SELECT s AS service_ym, billed_value, expected_value,
       CASE WHEN expected_value <> 0 THEN CAST(billed_value AS DOUBLE) / expected_value END AS completeness
FROM expected
