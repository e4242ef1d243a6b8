"""DuckDB SQL fragments shared across queries.

Most are common table expressions (CTEs), each named after its constant in lowercase.
"""

from __future__ import annotations

SALE_COLUMNS = """purchase_date, customer_id, title, quantity, item_price, total_amount, profit,
    category, ship_city, ship_state"""

IN_CALENDAR = "BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'"

TOTALS = """count(*) AS total_sales, sum(total_amount)::DECIMAL(22,2) AS total_revenue,
    sum(profit)::DECIMAL(22,2) AS total_profit"""


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def null_if_placeholder(expr: str, *placeholders: str) -> str:
    """Build SQL that maps empty strings and placeholders (case-insensitive) to null."""
    literals = ", ".join(f"'{placeholder}'" for placeholder in ("", *placeholders))
    return f"CASE WHEN lower({expr}) NOT IN ({literals}) THEN {expr} END"


def checked(source: str = "staging_oltp_data") -> str:
    """Build the CTEs ``checked`` (adds ``day`` and ``is_valid``) and ``valid`` (valid rows)."""
    return f"""
checked AS (
    SELECT *,
        CASE WHEN regexp_matches(purchase_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND purchase_date >= '0001' THEN TRY_CAST(purchase_date[:10] AS DATE) END AS day,
        coalesce(day {IN_CALENDAR} AND quantity > 0
            AND item_price >= 0 AND total_amount >= 0 AND profit >= 0
            AND length(title) <= 500 AND length(customer_id) <= 50 AND length(category) <= 100
            AND length(ship_city) <= 100 AND length(ship_state) <= 100, false) AS is_valid
    FROM {source}),
valid AS (SELECT * FROM checked WHERE is_valid)"""


FILE_RECORDS = r"""
lines AS (
    SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS number
    FROM (SELECT file_name,
              [rtrim(t, chr(13)) FOR t IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+')
               IF t <> chr(13)] AS texts
          FROM sale_files)),
cells AS (
    SELECT file_name, number,
        [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
         FOR c IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines),
spellings AS (
    SELECT [['purchase_date', 'Purchase-date', 'Purchase_Date'],
            ['customer_id', 'Customer ID', 'Customer_ID'], ['title', 'Title'],
            ['quantity', 'Quantity'], ['item_price', 'Item Price', 'Item_Price'],
            ['total_amount', 'Total_Amount'], ['profit', 'Profit (INR)', 'Profit'],
            ['category', 'Category_OLTP', 'Category'], ['ship_city', 'Ship-City', 'Ship_City'],
            ['ship_state', 'Ship-State', 'Ship_State']] AS names),
headers AS (
    SELECT file_name, coalesce(fields, []) AS header, (SELECT names FROM spellings) AS names
    FROM sale_files LEFT JOIN (FROM cells WHERE number = 1) USING (file_name)),
layouts AS (
    SELECT file_name, len(header) AS width,
        [list_max([list_position(header, s) FOR s IN n]) FOR n IN names] AS places,
        [n[1] FOR n IN names IF NOT list_has_any(header, n)] AS missing
    FROM headers),
texts AS (
    SELECT file_name, number,
        [CASE WHEN fields[p] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan') THEN fields[p] END
         FOR p IN places] AS v
    FROM cells JOIN layouts USING (file_name)
    WHERE number > 1 AND len(missing) = 0 AND len(fields) = width),
numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(m, '-?[0-9]+(\.[0-9]+)?')
               THEN TRY_CAST(m AS DECIMAL(30,2)) END FOR m IN v[5:7]] AS money
    FROM texts),
file_records AS (
    SELECT file_name, number, v[1] AS purchase_date, v[2] AS customer_id, v[3] AS title,
        CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS INT) END AS quantity,
        TRY_CAST(money[1] AS DECIMAL(10,2)) AS item_price,
        TRY_CAST(money[2] AS DECIMAL(12,2)) AS total_amount,
        TRY_CAST(money[3] AS DECIMAL(10,2)) AS profit,
        v[8] AS category, v[9] AS ship_city, v[10] AS ship_state
    FROM numbers)"""

_VALID_BODY = """CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*{')
    THEN body END"""

CATALOG_REPLIES = f"""
catalog_replies AS (
    SELECT *, row_number() OVER (PARTITION BY search_title ORDER BY response_id) AS attempt,
        {_VALID_BODY} AS sound_body, json_extract_string(sound_body, '$.docs[0]') AS doc
    FROM catalog_responses)"""

CATALOG_DOCS = f"""{CATALOG_REPLIES},
catalog_docs AS (
    SELECT search_title, doc FROM catalog_replies
    WHERE attempt <= 3 AND sound_body IS NOT NULL AND lower(search_title) NOT IN ('', 'nan')
    QUALIFY row_number() OVER (PARTITION BY search_title ORDER BY attempt) = 1)"""


def _join_array_sql(field: str, end: int) -> str:
    array_expr = f"json_extract_string(doc, '$.{field}[*]')"
    return f"CASE WHEN len({array_expr}) > 0 THEN array_to_string({array_expr}[1:{end}], ', ') END"


def _unknown_default_sql(label: str) -> str:
    return f"CASE WHEN doc IS NULL THEN 'Unknown {label}' ELSE 'Unknown' END"


API_COLUMNS = f"""doc IS NOT NULL AS api_found,
    coalesce(doc ->> 'title', 'Unknown') AS api_title,
    coalesce({_join_array_sql("author_name", 1)}, 'Unknown Author') AS api_author,
    coalesce({_join_array_sql("author_name", -1)}, {_unknown_default_sql("Author")}) AS api_authors_all,
    coalesce((doc ->> 'first_publish_year')::INT, 2020) AS api_first_publish_year,
    coalesce({_join_array_sql("isbn", 1)}, '0') AS api_isbn,
    coalesce({_join_array_sql("isbn", 3)}, '0') AS api_isbn_all,
    coalesce({_join_array_sql("publisher", 1)}, {_unknown_default_sql("Publisher")}) AS api_publisher,
    coalesce({_join_array_sql("publisher", 3)}, {_unknown_default_sql("Publisher")}) AS api_publishers_all,
    coalesce({_join_array_sql("language", 1)}, 'en') AS api_language,
    coalesce((doc ->> 'number_of_pages_median')::INT, 200) AS api_number_of_pages,
    coalesce({_join_array_sql("subject", 5)}, 'General') AS api_subject,
    coalesce((doc ->> 'edition_count')::INT, 1) AS api_edition_count,
    coalesce((doc ->> 'has_fulltext')::BOOLEAN, false) AS api_has_fulltext,
    'https://catalog.example' || coalesce(nullif(doc ->> 'key', ''), '/') AS api_search_url"""

CATALOG_SALES = f"""{CATALOG_DOCS},
catalog_sales AS (
    SELECT s.*, {API_COLUMNS}
    FROM staging_oltp_data s LEFT JOIN catalog_docs ON search_title = {trim("title")})"""

VOLUME_REPLIES = f"""
volume_bodies AS (
    SELECT response_id, search_query, {_VALID_BODY} AS sound_body,
        json_extract_string(sound_body, '$.items[0].volumeInfo') AS info
    FROM volume_responses),
volume_replies AS (
    SELECT response_id, search_query,
        CASE WHEN info IS NOT NULL THEN 'found'
             WHEN sound_body IS NOT NULL THEN 'not_found' ELSE 'failed' END AS outcome,
        coalesce((info ->> 'averageRating')::DOUBLE, 0) AS rating,
        coalesce((info ->> 'ratingsCount')::INT, 0) AS ratings_count,
        coalesce((info ->> 'pageCount')::INT, 0) AS pages,
        CASE WHEN json_type(info, '$.categories') = 'ARRAY'
             THEN coalesce(array_to_string(json_extract_string(info, '$.categories[*]'), ', '), '')
             ELSE 'Unknown' END AS categories,
        coalesce(info ->> 'description', '') AS description
    FROM volume_bodies),
first_replies AS (
    FROM volume_replies
    QUALIFY row_number() OVER (PARTITION BY search_query ORDER BY response_id) = 1)"""

UPDATED_CACHE = f"""{VOLUME_REPLIES},
updated_cache AS (
    SELECT title, 'cached' AS origin, rating, ratings_count, pages, categories, description
    FROM volume_cache
    UNION ALL
    SELECT title, outcome, rating, ratings_count, pages, categories, description
    FROM (SELECT DISTINCT {null_if_placeholder(trim("title"), "unknown")} AS title FROM staging_oltp_data)
    JOIN first_replies ON search_query = 'intitle:' || title
    WHERE outcome <> 'failed' AND title NOT IN (SELECT title FROM volume_cache))"""

GOOGLE_COLUMNS = """coalesce(rating, 0) AS google_rating,
    coalesce(ratings_count, 0) AS google_ratings_count, coalesce(pages, 0) AS google_page_count,
    coalesce(categories, 'Unknown') AS google_categories,
    coalesce(description, '') AS google_description"""

FLAT_SALES = f"""
flat_sales AS (
    SELECT sale_id, profit, quantity, total_amount, category_name AS category, city, state,
        month(purchase_date)::INT AS month, quarter(purchase_date)::INT AS quarter
    FROM fact_sales JOIN dim_category USING (category_id) JOIN dim_location USING (location_id)
    WHERE purchase_date {IN_CALENDAR})"""
