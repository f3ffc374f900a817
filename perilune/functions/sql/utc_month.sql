CAST(date_trunc('month', timezone('UTC', $1)) AS DATE)
