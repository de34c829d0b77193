-- uses: split_facts
SELECT row_id, split_name, unnest(['drug', 'region', 'season', 'drug_type', 'overall_sentiment',
       'category']) AS feature,
       unnest([drug, region, season, drug_type, overall_sentiment, category]) AS member
FROM split_facts
