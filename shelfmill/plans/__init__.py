"""End-to-end jobs that combine operators, write their results and record an audit trail."""
