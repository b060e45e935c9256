SELECT buurtcode, buurtnaam, wijkcode, gemeentecode, gemeentenaam, aantal_inwoners, md5(geometry) AS shape
FROM buurten
WHERE aantal_inwoners >= 0
