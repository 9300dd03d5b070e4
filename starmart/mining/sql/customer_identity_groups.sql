WITH RECURSIVE persons AS (
    SELECT customer_unique_id AS person, customer_id
    FROM shop_customers
    WHERE customer_unique_id IS NOT NULL
), holdings AS (
    SELECT person, 'record ' || customer_id AS thing FROM persons
    UNION
    SELECT person, 'review ' || review_id
    FROM persons
    JOIN shop_orders USING (customer_id)
    JOIN shop_reviews USING (order_id)
), links AS (
    SELECT DISTINCT a.person, b.person AS other FROM holdings a JOIN holdings b USING (thing)
), reachable (person, other) AS (
    SELECT DISTINCT person, person FROM persons
    UNION
    SELECT reachable.person, links.other FROM reachable JOIN links ON links.person = reachable.other
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY person
