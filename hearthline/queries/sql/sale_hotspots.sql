WITH RECURSIVE dense AS (
    SELECT * FROM (
        SELECT floor(longitude * 64)::BIGINT AS cell_x, floor(latitude * 64)::BIGINT AS cell_y, count(*) AS cell_sales
        FROM cleaned_sales
        WHERE usable
        GROUP BY ALL
    )
    QUALIFY cell_sales > avg(cell_sales) OVER ()
),
reached AS (
    SELECT *, cell_x AS x, cell_y AS y, cell_sales AS sales FROM dense
    UNION
    SELECT reached.cell_x, reached.cell_y, reached.cell_sales, dense.*
    FROM reached JOIN dense ON dense.cell_x BETWEEN x - 1 AND x + 1 AND dense.cell_y BETWEEN y - 1 AND y + 1
)
SELECT
    cell_x,
    cell_y,
    cell_sales,
    min(x) AS hotspot_x,
    first(y ORDER BY x, y) AS hotspot_y,
    count(*) AS hotspot_cells,
    sum(sales)::BIGINT AS hotspot_sales
FROM reached
GROUP BY ALL
