"""DataFrame -> DataFrame operators: cleaning, delay reports, audits, joins, serving, network."""
