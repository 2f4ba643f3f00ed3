"""Reports, audits, models and jobs built from the operators."""
