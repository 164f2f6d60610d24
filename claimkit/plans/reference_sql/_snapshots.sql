-- Counted archive of each snapshot month (the greatest name), months whose
-- counted archive holds all sixteen members, decoded lines (Latin-1, one
-- trailing carriage return dropped), parsed layouts and sliced values.
counted AS (
    SELECT substr(archive, 17, 6) AS version, max(archive) AS archive
    FROM (SELECT DISTINCT archive FROM code_table_lines)
    GROUP BY 1
),
complete AS (
    SELECT c.version
    FROM counted c
    JOIN (SELECT DISTINCT archive, member FROM code_table_lines) m ON m.archive = c.archive
    WHERE m.member IN (
        'tb_procedimento.txt', 'tb_procedimento_layout.txt', 'tb_grupo.txt', 'tb_grupo_layout.txt',
        'tb_sub_grupo.txt', 'tb_sub_grupo_layout.txt', 'tb_forma_organizacao.txt',
        'tb_forma_organizacao_layout.txt', 'tb_financiamento.txt', 'tb_financiamento_layout.txt',
        'tb_rubrica.txt', 'tb_rubrica_layout.txt', 'tb_ocupacao.txt', 'tb_ocupacao_layout.txt',
        'tb_cid.txt', 'tb_cid_layout.txt')
    GROUP BY c.version
    HAVING count(*) = 16
),
decoded AS (
    SELECT version, archive, member, line_no,
           regexp_replace(
               array_to_string(
                   list_transform(range(0, length(h), 2),
                                  lambda i: chr(('0x' || substr(h, i + 1, 2))::INTEGER)),
                   ''),
               '\r$', '') AS text
    FROM (
        SELECT c.version, l.archive, l.member, CAST(l.line_no AS INTEGER) AS line_no, hex(l.line) AS h
        FROM code_table_lines l JOIN counted c ON l.archive = c.archive
    )
),
layout AS (
    SELECT version, tbl, column_name,
           TRY_CAST(regexp_replace(parts[2], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) AS size,
           TRY_CAST(regexp_replace(parts[3], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) AS start_pos,
           TRY_CAST(regexp_replace(parts[4], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) AS end_pos,
           regexp_replace(parts[5], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS type
    FROM (
        SELECT version, parts, regexp_replace(member, '_layout\.txt$', '') AS tbl,
               regexp_replace(parts[1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS column_name
        FROM (SELECT version, member, string_split(text, ',') AS parts FROM decoded WHERE member LIKE '%\_layout.txt' ESCAPE '\')
    )
    WHERE column_name <> '' AND lower(column_name) <> 'coluna'
),
sliced AS (
    SELECT d.version, l.tbl, d.line_no, l.column_name,
           regexp_replace(substr(d.text, l.start_pos, greatest(l.end_pos - l.start_pos + 1, 0)),
                          '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS value
    FROM decoded d
    JOIN layout l ON d.version = l.version AND d.member = l.tbl || '.txt'
    WHERE l.start_pos IS NOT NULL AND l.end_pos IS NOT NULL
),
