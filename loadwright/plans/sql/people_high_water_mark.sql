SELECT max(people_id) AS mark FROM policyholders_loaded
