WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT * FROM dim_diagnosis
