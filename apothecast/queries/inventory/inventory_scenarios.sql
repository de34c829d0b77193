-- uses: position_spread
SELECT model_name, region, service_pct, lead_days, service_z, count(*) AS drug_count,
       sum(round_even(round(service_z * s * sqrt(lead_days), 9), 0)) AS total_safety_stock,
       sum(round_even(round(lead_days * m + service_z * s * sqrt(lead_days), 9), 0)) AS total_reorder_point
FROM (
    SELECT *, unnest([90, 95, 99]) AS service_pct, unnest([1.28, 1.65, 2.33])::DOUBLE AS service_z
    FROM (SELECT *, unnest([3, 7, 14]) AS lead_days FROM position_spread)
)
GROUP BY ALL
