-- uses: particle_facts
-- The particle facts of outdoor sensors, with all their dimensions.
SELECT * FROM particle_facts WHERE NOT is_indoor
