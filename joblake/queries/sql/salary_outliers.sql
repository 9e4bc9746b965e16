SELECT *, if(salary_max > peer_median, 'high', 'low') AS direction
FROM salaries_with_peers
WHERE peer_count >= 10 AND (salary_max > 3 * peer_median OR salary_max * 3 < peer_median)
