SELECT offer_id, apr,
       CASE WHEN apr IS NULL THEN NULL
            ELSE CAST(apr > 10 AS INT) + CAST(apr > 15 AS INT) + CAST(apr > 20 AS INT) + CAST(apr > 25 AS INT) + CAST(apr > 30 AS INT) END AS bin
FROM offers
