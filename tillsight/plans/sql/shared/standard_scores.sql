coalesce((COLUMNS('_z') - avg(COLUMNS('_z')) OVER ()) / nullif(stddev_pop(COLUMNS('_z')) OVER (), 0), 0)
