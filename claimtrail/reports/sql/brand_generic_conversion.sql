WITH kinds AS (
    SELECT ndc, coalesce(
        (MAP {'T': 'BRAND', 'G': 'GENERIC', 'B': 'BRANDED GENERIC'})[min(mkted_prod_typ_cd)], 'UNKNOWN') AS kind
    FROM products
    GROUP BY ndc
)
SELECT *, journeys / sum(journeys) OVER (PARTITION BY product_group, rx_type) AS share
FROM (
    SELECT product_group, tried.kind AS rx_type, coalesce(filled.kind, 'NOT FILLED') AS fill_type, count(*) AS journeys
    FROM {{journeys}}
    JOIN kinds tried ON tried.ndc = rx.ndc_cd
    LEFT JOIN kinds filled ON filled.ndc = fill.ndc_cd
    GROUP BY ALL
)
