WITH
-- include: _claims
approved AS (SELECT aih_number, count(*) AS n, coalesce(sum(value_total), 0) AS v FROM en_rd GROUP BY aih_number),
rejected AS (SELECT aih_number, count(*) AS n, coalesce(sum(value_total), 0) AS v FROM en_rj GROUP BY aih_number),
services AS (SELECT aih_number, count(*) AS n, coalesce(sum(value_approved), 0) AS v FROM en_sp GROUP BY aih_number)
SELECT aih_number, coalesce(a.n, 0) AS approved_rows, coalesce(r.n, 0) AS rejected_rows, coalesce(s.n, 0) AS service_rows,
       coalesce(a.v, 0) AS approved_value, coalesce(r.v, 0) AS rejected_value, coalesce(s.v, 0) AS services_value,
       coalesce(a.v, 0) + coalesce(r.v, 0) - coalesce(s.v, 0) AS difference
FROM approved a FULL JOIN rejected r USING (aih_number) FULL JOIN services s USING (aih_number)
