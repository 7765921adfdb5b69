WITH source AS ${behaviors}
SELECT *, purchases / nullif(views, 0) AS conversion FROM ${item_standings} WHERE view_rnk <= 3 OR purchase_rnk <= 3
