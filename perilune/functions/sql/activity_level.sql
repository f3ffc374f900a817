CASE
    WHEN bool_or(class_type LIKE 'X%') FILTER ($1) THEN 'high'
    WHEN bool_or(class_type LIKE 'M%') FILTER ($1) OR count(event_id) FILTER ($1) >= 3 THEN 'moderate'
    WHEN count(event_id) FILTER ($1) > 0 THEN 'low'
    ELSE 'none'
END
