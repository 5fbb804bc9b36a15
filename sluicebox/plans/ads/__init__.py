"""Social and search advertising jobs: daily tables, backlogs and campaign performance."""
