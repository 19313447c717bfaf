-- Nodes in the default report scope: apps.usage, an org label with the word cforg, a space label with the word space, a leaf.
SELECT customer_id, resource_natural_id, slug, path FROM resource_node
WHERE path IS NOT NULL AND len(string_split(path, '.')) >= 5
  AND string_split(path, '.')[1] = 'apps' AND string_split(path, '.')[2] = 'usage'
  AND list_contains(string_split(string_split(path, '.')[3], '_'), 'cforg')
  AND list_contains(string_split(string_split(path, '.')[4], '_'), 'space')
