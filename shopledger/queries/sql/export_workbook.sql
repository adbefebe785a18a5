-- uses: state_summary
SELECT * FROM state_summary
