SELECT 'partner' AS feed, id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (coalesce(n, '<n>') || '|' || coalesce(t, '<n>'))) AS BIGINT) AS versions, min(ingest_seq) AS kept_ingest_seq
FROM (SELECT NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS id,
             regexp_replace(partner_name, '@EDGE@', '', 'g') AS n, regexp_replace(partner_type, '@EDGE@', '', 'g') AS t, ingest_seq
      FROM partner_feed)
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'affiliate', id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (coalesce(n, '<n>') || '|' || coalesce(p, '<n>') || '|' || coalesce(s, '<n>') || '|' || coalesce(t, '<n>'))) AS BIGINT),
       min(ingest_seq)
FROM (SELECT NULLIF(regexp_replace(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS id,
             regexp_replace(affiliate_name, '@EDGE@', '', 'g') AS n, regexp_replace(parent_id, '@EDGE@', '', 'g') AS p,
             regexp_replace(state, '@EDGE@', '', 'g') AS s, regexp_replace(program_tier_id_tier, '@EDGE@', '', 'g') AS t, ingest_seq
      FROM affiliate_feed)
GROUP BY id HAVING count(*) > 1
