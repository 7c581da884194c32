WITH labelled AS (
    SELECT row_id, region, market, ['winter', 'spring', 'summer', 'autumn'][month(ts) % 12 // 3 + 1] AS season
    FROM load_history LEFT JOIN grid_regions USING (region)
), counted AS (
    SELECT category, value, count(*) AS n
    FROM labelled UNPIVOT (value FOR category IN (region, market, season))
    GROUP BY ALL
), listed AS (
    SELECT *,
        ARRAY(SELECT value FROM counted WHERE category = 'region' ORDER BY n DESC, value) AS regions,
        ARRAY(SELECT value FROM counted WHERE category = 'market' ORDER BY n DESC, value) AS markets,
        ARRAY(SELECT value FROM counted WHERE category = 'season' ORDER BY n DESC, value) AS seasons
    FROM labelled
)
SELECT row_id, (list_position(regions, region) - 1)::INT AS region_index,
    coalesce(list_position(markets, market) - 1, len(markets))::INT AS market_index,
    (list_position(seasons, season) - 1)::INT AS season_index,
    [if(one = market, 1, 0) FOR one IN markets] AS market_onehot,
    [if(one = season, 1, 0) FOR one IN seasons] AS season_onehot
FROM listed
