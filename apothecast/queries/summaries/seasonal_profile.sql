-- uses: cleaned_records
SELECT drug,
       avg(demand) FILTER (month_num = 1) AS month_01, avg(demand) FILTER (month_num = 2) AS month_02,
       avg(demand) FILTER (month_num = 3) AS month_03, avg(demand) FILTER (month_num = 4) AS month_04,
       avg(demand) FILTER (month_num = 5) AS month_05, avg(demand) FILTER (month_num = 6) AS month_06,
       avg(demand) FILTER (month_num = 7) AS month_07, avg(demand) FILTER (month_num = 8) AS month_08,
       avg(demand) FILTER (month_num = 9) AS month_09, avg(demand) FILTER (month_num = 10) AS month_10,
       avg(demand) FILTER (month_num = 11) AS month_11, avg(demand) FILTER (month_num = 12) AS month_12
FROM cleaned_records
WHERE drug IS NOT NULL
GROUP BY drug
