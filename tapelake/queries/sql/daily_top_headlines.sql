-- uses: day_titles
SELECT date,
       coalesce(titles[1], '') AS top1, coalesce(titles[2], '') AS top2,
       coalesce(titles[3], '') AS top3, coalesce(titles[4], '') AS top4,
       coalesce(titles[5], '') AS top5, coalesce(titles[6], '') AS top6,
       coalesce(titles[7], '') AS top7, coalesce(titles[8], '') AS top8,
       coalesce(titles[9], '') AS top9, coalesce(titles[10], '') AS top10,
       coalesce(titles[11], '') AS top11, coalesce(titles[12], '') AS top12,
       coalesce(titles[13], '') AS top13, coalesce(titles[14], '') AS top14,
       coalesce(titles[15], '') AS top15, coalesce(titles[16], '') AS top16,
       coalesce(titles[17], '') AS top17, coalesce(titles[18], '') AS top18,
       coalesce(titles[19], '') AS top19, coalesce(titles[20], '') AS top20,
       coalesce(titles[21], '') AS top21, coalesce(titles[22], '') AS top22,
       coalesce(titles[23], '') AS top23, coalesce(titles[24], '') AS top24,
       coalesce(titles[25], '') AS top25
FROM day_titles
