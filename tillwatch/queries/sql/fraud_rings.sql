-- Every node takes over the lowest payment id that a neighbour knows, until none changes.
WITH RECURSIVE used AS ${linking_payments},
arcs AS (SELECT email AS tail, card AS head FROM used UNION SELECT card, email FROM used),
rings(node, ring_id) USING KEY (node) AS (
    SELECT card, min(payment_id) FROM used GROUP BY card
    UNION ALL
    SELECT head, min(sender.ring_id)
    FROM rings sender
    JOIN arcs ON tail = sender.node
    LEFT JOIN recurring.rings known ON known.node = head
    WHERE known.ring_id IS NULL OR sender.ring_id < known.ring_id
    GROUP BY head)
SELECT ring_id, count(DISTINCT email) AS emails, count(DISTINCT card) AS cards, count(*) AS payments,
       sum(is_fraud_transaction)::BIGINT AS frauds, avg(is_fraud_transaction) AS fraud_rate
FROM used JOIN rings ON node = card
GROUP BY ring_id
