SELECT p.id, p.external_id FROM portal_projects p
WHERE p.external_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM project_index i WHERE i.codi = p.external_id)
