SELECT * EXCLUDE (clube), (pvp1 * quantidade)::DECIMAL(32, 7) AS valor_total FROM ({{price_tiers}})
