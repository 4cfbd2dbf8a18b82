SELECT * FROM policyholders
