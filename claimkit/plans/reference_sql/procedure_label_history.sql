WITH
-- include: _dimensions
ranked AS (
    SELECT d.*, r.rk FROM dim_procedure d
    JOIN (SELECT version, dense_rank() OVER (ORDER BY version) AS rk FROM (SELECT DISTINCT version FROM dim_procedure)) r
      USING (version)
),
flagged AS (
    SELECT *,
           CASE WHEN lag(rk) OVER w IS NULL OR rk <> lag(rk) OVER w + 1
                  OR procedure_label IS DISTINCT FROM lag(procedure_label) OVER w
                  OR procedure_group IS DISTINCT FROM lag(procedure_group) OVER w
                  OR procedure_subgroup IS DISTINCT FROM lag(procedure_subgroup) OVER w
                  OR procedure_form IS DISTINCT FROM lag(procedure_form) OVER w
                  OR procedure_complexity IS DISTINCT FROM lag(procedure_complexity) OVER w
                  OR procedure_funding IS DISTINCT FROM lag(procedure_funding) OVER w
                  OR procedure_subfunding IS DISTINCT FROM lag(procedure_subfunding) OVER w
                THEN 1 ELSE 0 END AS is_new
    FROM ranked
    WINDOW w AS (PARTITION BY procedure_code ORDER BY rk)
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY procedure_code ORDER BY rk ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
)
SELECT procedure_code, min(version) AS first_version, max(version) AS last_version,
       any_value(procedure_label) AS procedure_label, any_value(procedure_group) AS procedure_group,
       any_value(procedure_subgroup) AS procedure_subgroup, any_value(procedure_form) AS procedure_form,
       any_value(procedure_complexity) AS procedure_complexity, any_value(procedure_funding) AS procedure_funding,
       any_value(procedure_subfunding) AS procedure_subfunding
FROM numbered
GROUP BY procedure_code, run
