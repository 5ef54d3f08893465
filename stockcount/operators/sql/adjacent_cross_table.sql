SELECT relation, count(*) AS pairs,
  count(*) FILTER (WHERE a_is_error AND b_is_error) AS both,
  count(*) FILTER (WHERE (a_is_error AND NOT b_is_error) OR (NOT a_is_error AND b_is_error)) AS one,
  count(*) FILTER (WHERE NOT a_is_error AND NOT b_is_error) AS neither
FROM pairs GROUP BY relation
