SELECT * EXCLUDE (kind) FROM categorised_sites WHERE kind = 'intl'
