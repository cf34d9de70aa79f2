"""Jobs: operators composed into runs that read tables and write layers."""
