"""End-to-end jobs that run plans, fit models, report on them and publish the results."""
