SELECT * FROM (SELECT DISTINCT directory, file_name, upper(substr(file_name, 1, 2)) AS file_type,
           upper(substr(file_name, 3, 2)) AS state,
           make_date(CAST('20' || substr(file_name, 5, 2) AS INTEGER), CAST(substr(file_name, 7, 2) AS INTEGER), 1)
               AS publication_date
    FROM file_listing
    WHERE regexp_full_match(file_name, '(?i)[a-z]{2}[a-z]{2}[0-9]{4}[a-z]*\.dbc')
      AND regexp_full_match('20' || substr(file_name, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')) c
WHERE directory = 'sia/dados' AND file_type = 'PA'
  AND publication_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-01'
