-- uses: cleaned_records, impute_prescriptions
SELECT c.drug, year_num, month_num, coalesce(sum(demand), 0) AS total_demand, avg(demand) AS avg_demand,
       max(demand) AS max_demand, stddev_samp(demand) AS std_demand, avg(prescription_volume) AS avg_prescription
FROM cleaned_records c JOIN impute_prescriptions USING (row_id)
WHERE c.drug IS NOT NULL
GROUP BY ALL
