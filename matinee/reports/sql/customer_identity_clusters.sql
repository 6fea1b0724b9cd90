WITH RECURSIVE links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM silver_customers a JOIN silver_customers b ON trim(a.email, ' ') = trim(b.email, ' ')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM silver_customers a JOIN silver_customers b USING (phone)
    WHERE replace(phone, phone[1], '') <> ''
),
reachable AS (
    SELECT here, there FROM links
    UNION
    SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there
)
SELECT here AS customer_id, min(there) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
