WITH RECURSIVE used AS ${linking_payments},
arcs AS (SELECT email AS tail, card AS head FROM used UNION SELECT card, email FROM used),
reached(node, hops) USING KEY (node) AS (
    SELECT DISTINCT card, 0 FROM used WHERE is_fraud_transaction = 1
    UNION ALL
    SELECT DISTINCT head, hops + 1
    FROM reached JOIN arcs ON tail = node
    WHERE head NOT IN (SELECT node FROM recurring.reached))
SELECT split_part(node, ':', 1) AS entity_kind, substr(node, strpos(node, ':') + 1) AS entity_key, hops
FROM (SELECT DISTINCT tail AS node FROM arcs) LEFT JOIN reached USING (node)
