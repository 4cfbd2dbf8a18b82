SELECT * FROM policyholders WHERE people_id > 1050000
