WITH files AS (
    SELECT DISTINCT state, strftime(publication_date, '%Y%m') AS ym FROM (SELECT DISTINCT directory, file_name, upper(substr(file_name, 1, 2)) AS file_type,
           upper(substr(file_name, 3, 2)) AS state,
           make_date(CAST('20' || substr(file_name, 5, 2) AS INTEGER), CAST(substr(file_name, 7, 2) AS INTEGER), 1)
               AS publication_date
    FROM file_listing
    WHERE regexp_full_match(file_name, '(?i)[a-z]{2}[a-z]{2}[0-9]{4}[a-z]*\.dbc')
      AND regexp_full_match('20' || substr(file_name, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')) c
    WHERE file_type = 'PA' AND state IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO')
),
grid AS (
    SELECT s.state, strftime(m, '%Y%m') AS ym
    FROM (SELECT unnest(['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO']) AS state) s,
         (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS m) g
)
SELECT state, ym FROM grid EXCEPT SELECT state, ym FROM files
