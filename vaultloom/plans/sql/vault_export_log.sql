SELECT concat(group_id, ',', user_id, ',', user_id_from, ',', event, ',',
              replace(strftime(event_dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')) AS line
FROM {stored_events}
WHERE (length(event) NOT BETWEEN 1 AND 50 OR regexp_matches(event, '[,\r\n]')) IS NOT TRUE
  AND (year(event_dt) NOT BETWEEN 1 AND 9999) IS NOT TRUE
