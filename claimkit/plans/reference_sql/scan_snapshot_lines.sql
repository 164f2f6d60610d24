WITH
-- include: _snapshots
done AS (SELECT 1)
SELECT version, archive, line_no, text FROM decoded WHERE member = 'tb_procedimento.txt'
