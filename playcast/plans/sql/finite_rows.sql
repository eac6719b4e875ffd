-- History and feed rows together, without NaN and infinities. History rows have no batch_id.
SELECT * REPLACE (
    if(isfinite(x), x, NULL) AS x,
    if(isfinite(y), y, NULL) AS y,
    if(isfinite(speed), speed, NULL) AS speed,
    if(isfinite(accel), accel, NULL) AS accel,
    if(isfinite(heading), heading, NULL) AS heading,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(humidity), humidity, NULL) AS humidity
)
FROM (SELECT * FROM tracking UNION ALL BY NAME SELECT * FROM tracking_feed)
