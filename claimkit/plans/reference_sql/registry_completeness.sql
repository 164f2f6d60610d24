SELECT '20' || substr(file_name, 5, 4) AS ym, count(DISTINCT upper(substr(file_name, 3, 2))) AS n,
       count(DISTINCT upper(substr(file_name, 3, 2))) = 27 AS complete
FROM file_listing
WHERE directory = 'cnes/st' AND regexp_full_match(file_name, '(?i)st[a-z]{2}[0-9]{2}(0[1-9]|1[0-2])[a-z]*\.dbc')
GROUP BY 1
