-- Input columns with more than ten percent missing values, worst first.
WITH m AS ({{missing_values}}),
r AS (SELECT table_name, column_name, CAST(n_missing AS BIGINT) AS n_missing, 100.0 * n_missing / n_rows AS pct_missing FROM m)
SELECT table_name, column_name, n_missing, pct_missing,
       CAST(row_number() OVER (ORDER BY pct_missing DESC, table_name, column_name) AS INTEGER) AS rank
FROM r WHERE pct_missing > 10
