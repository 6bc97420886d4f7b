-- Lines, extra copies of whole rows and orphan lines per line table.
WITH d AS ({{duplicate_rows}}), o AS ({{order_orphans}})
SELECT d.table_name, d.n_rows AS n_lines, d.n_extra_copies, o.n_orphan_lines
FROM d JOIN o ON o.table_name = d.table_name
WHERE d.table_name IN ('order_products__prior', 'order_products__train')
