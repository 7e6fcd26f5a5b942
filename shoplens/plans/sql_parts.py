"""SQL fragments shared by the SQL statements kept beside the jobs (DuckDB dialect)."""

# The first line of every order: the row with the lowest row_id per order_id.
LOADED_ORDERS_CTE = """loaded AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1
)"""

# order_date read in the slash form only: M/d/yyyy after trimming spaces.
SLASH_DATE = ("CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
              "THEN CAST(try_strptime(trim(order_date), '%m/%d/%Y') AS DATE) END")

# order_date read with '/' or '-' (the same one twice): M/d/yyyy or M-d-yyyy.
MONTH_FIRST_DATE = (
    "CASE WHEN regexp_full_match(trim(order_date), "
    "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "THEN CAST(coalesce(try_strptime(trim(order_date), '%m/%d/%Y'), "
    "try_strptime(trim(order_date), '%m-%d-%Y')) AS DATE) END")
