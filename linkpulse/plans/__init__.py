"""Jobs wired from the operators: batch jobs and the named queries."""
