-- Every chain of holdings is followed; two companies share a ring if each reaches the other.
WITH RECURSIVE holdings AS (
  SELECT DISTINCT interest_statement_id AS owner, subject_statement_id AS company
  FROM openownership_relationships
  WHERE interest_type = 'shareholding' AND coalesce(share_percent, 1) > 0
    AND interest_statement_id <> subject_statement_id
),
reached AS (
  SELECT owner, company FROM holdings
  UNION
  SELECT r.owner, h.company FROM reached r JOIN holdings h ON h.owner = r.company
),
members AS (
  SELECT a.owner AS company_id, min(a.company) AS ring_id, count(*) AS ring_size
  FROM reached a JOIN reached b ON b.owner = a.company AND b.company = a.owner
  GROUP BY a.owner
),
outside AS (
  SELECT m.ring_id, count(DISTINCT h.owner) AS owners
  FROM holdings h JOIN members m ON m.company_id = h.company
  LEFT JOIN members o ON o.company_id = h.owner AND o.ring_id = m.ring_id
  WHERE o.company_id IS NULL
  GROUP BY m.ring_id
)
SELECT m.company_id, m.ring_id, m.ring_size, coalesce(o.owners, 0) AS outside_owners
FROM members m LEFT JOIN outside o USING (ring_id)
