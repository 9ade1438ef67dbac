SELECT m.ibge, m.label, count(b.siafi) AS row_count
FROM municipalities m LEFT JOIN current_branches b ON b.siafi = m.siafi
GROUP BY ALL
