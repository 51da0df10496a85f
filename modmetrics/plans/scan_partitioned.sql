-- Every decisions row as stored.
SELECT ad_id, site_code, source, decision, category, received, matches, year, month, day FROM decisions
