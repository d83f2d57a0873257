-- The ten products that earn the most, with the units behind that revenue.
SELECT ProductID, Description, SUM(LineTotal) AS Revenue, SUM(Quantity) AS Units
FROM Fact_Invoice JOIN Dim_Product USING (ProductKey)
GROUP BY ALL
ORDER BY Revenue DESC, ProductID
LIMIT 10;
