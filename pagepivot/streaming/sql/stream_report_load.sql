-- uses: union_report
SELECT * FROM union_report
