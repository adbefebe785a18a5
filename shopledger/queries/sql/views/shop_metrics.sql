-- uses: run_data_checks, kpi_summary
SELECT check_name AS metric, num_rows::DOUBLE AS amount FROM run_data_checks
UNION ALL SELECT 'revenue', revenue FROM kpi_summary
UNION ALL SELECT 'num_orders', num_orders FROM kpi_summary
UNION ALL SELECT 'num_customers', num_customers FROM kpi_summary
UNION ALL SELECT 'aov', aov FROM kpi_summary
