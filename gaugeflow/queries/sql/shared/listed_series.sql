-- uses: validate_requests
SELECT trim(unnest(selection.codes), E' \t\r\n') AS station_code, validate_requests.variable
FROM collect_requests JOIN validate_requests USING (request_id)
WHERE reject_reason IS NULL AND selection.kind = 'codes'
