-- uses: dated_measures
SELECT row_id, drug, coalesce(d.prescription_volume, middle) AS prescription_volume,
       d.prescription_volume IS NULL AND middle IS NOT NULL AS was_imputed
FROM dated_measures d LEFT JOIN (SELECT drug, median(prescription_volume) AS middle FROM dated_measures
    GROUP BY drug) USING (drug)
