-- uses: clean_categories
WITH RECURSIVE links AS (
    SELECT DISTINCT category_name AS child, parent_category AS parent
    FROM clean_categories
    WHERE category_name IS NOT NULL AND lower(parent_category) <> 'all'
), walks(category_name, ancestor, steps) AS (
    SELECT category_name, category_name, 0::BIGINT FROM clean_categories WHERE category_name IS NOT NULL
    UNION
    SELECT category_name, parent, steps + 1
    FROM walks JOIN links ON child = ancestor
    WHERE steps < (SELECT count(*) FROM links)
)
SELECT category_name, ancestor, min(steps) AS distance,
       ancestor NOT IN (SELECT child FROM links) AS ancestor_is_top,
       category_name IN (SELECT w.ancestor FROM walks w WHERE w.ancestor = w.category_name AND w.steps > 0) AS in_cycle
FROM walks
GROUP BY category_name, ancestor
