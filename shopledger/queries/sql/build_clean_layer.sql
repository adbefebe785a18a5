-- uses: etl_summary
-- The way through CSV files changes no count.
SELECT * FROM etl_summary
