WITH
-- include: _snapshots
asked AS (
    SELECT strftime(unnest(generate_series(DATE '2021-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)), '%Y%m') AS version
),
required AS (
    SELECT unnest(['tb_procedimento.txt', 'tb_procedimento_layout.txt', 'tb_grupo.txt', 'tb_grupo_layout.txt',
        'tb_sub_grupo.txt', 'tb_sub_grupo_layout.txt', 'tb_forma_organizacao.txt',
        'tb_forma_organizacao_layout.txt', 'tb_financiamento.txt', 'tb_financiamento_layout.txt',
        'tb_rubrica.txt', 'tb_rubrica_layout.txt', 'tb_ocupacao.txt', 'tb_ocupacao_layout.txt',
        'tb_cid.txt', 'tb_cid_layout.txt']) AS member
)
SELECT c.version, r.member
FROM counted c CROSS JOIN required r
WHERE c.version IN (SELECT version FROM asked)
  AND NOT EXISTS (SELECT 1 FROM code_table_lines l WHERE l.archive = c.archive AND l.member = r.member)
UNION ALL
SELECT version, CAST(NULL AS VARCHAR) AS member FROM asked WHERE version NOT IN (SELECT version FROM counted)
