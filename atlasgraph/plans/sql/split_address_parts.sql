SELECT node_id, sourceid, trim(part, ' ') AS part FROM (
  SELECT node_id, sourceid, unnest(CASE WHEN address IS NULL THEN [NULL::VARCHAR]
           WHEN strpos(address, ',') = 0 THEN
             CASE WHEN length(address) >= 2 THEN [address, substr(address, 2)] ELSE [address] END
           WHEN suffix(address, ',') THEN
             list_slice(string_split(address, ','), 1, len(string_split(address, ',')) - 1)
           ELSE string_split(address, ',') END) AS part
  FROM icij_nodes_addresses
)
