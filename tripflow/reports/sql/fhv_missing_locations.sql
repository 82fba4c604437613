SELECT count(*) FILTER (coalesce(pulocationid, dolocationid) IS NULL) AS trips FROM fhv_trips
