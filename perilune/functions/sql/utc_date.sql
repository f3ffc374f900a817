CAST(timezone('UTC', $1) AS DATE)
